"""Jobs that build, refresh and audit features derived from patient events."""
