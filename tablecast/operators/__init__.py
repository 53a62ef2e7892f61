"""DataFrame operators that handle data skew from hot keys or heavily duplicated rows."""
