"""Jobs that diagnose and repair failed song matches, as the log identifies songs only by text."""
