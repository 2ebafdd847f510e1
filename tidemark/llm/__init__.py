"""Text operators for preparing training data, one module per operator.

Every operator takes DataFrames and column names, ignores columns it was not
given, and returns a DataFrame.  ``queries`` applies each one to the landed
tables.
"""
