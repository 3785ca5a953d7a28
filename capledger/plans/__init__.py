"""Entry points that read a folder of input tables and return or write results."""
