"""Plans that compose operators into settlement runs and reports."""
