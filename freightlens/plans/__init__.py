"""Jobs and report queries composed from the operators."""
