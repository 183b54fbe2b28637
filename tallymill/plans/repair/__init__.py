"""Jobs for manually maintained order files, whose fields are unvalidated strings."""
