"""Generic, column-parameterised DataFrame -> DataFrame operators.

They know nothing about the domain's tables: callers pass column names,
keys, orderings and thresholds. All of them are usable with
``DataFrame.transform``.
"""
