"""Jobs on the daily visit history: calendar features, data splits and baseline forecasts."""
