"""Sources, sinks, loads and table layouts."""
