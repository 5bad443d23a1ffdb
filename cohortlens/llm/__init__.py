"""Text-corpus preparation: filters, duplicate removal, scoring, counting and mixing.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to
a folder of tables.  Nothing else in the library imports this subpackage.
"""
