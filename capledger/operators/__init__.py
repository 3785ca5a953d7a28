"""Operators of the study, each a pure ``DataFrame -> DataFrame`` step."""
