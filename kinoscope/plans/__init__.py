"""Jobs that read the raw tables under a data folder and compose the operators."""
