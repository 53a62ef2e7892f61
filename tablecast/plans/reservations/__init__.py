"""Jobs that process reservations from the two booking systems, ``air`` and ``hpg``."""
