"""DataFrame-to-DataFrame operators.  None of them collects to the driver."""
