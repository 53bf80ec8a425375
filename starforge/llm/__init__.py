"""Training-data preparation: tokens, chat turns, cleaning and near-duplicates.

Each module holds one operator over Spark DataFrames; ``jobs`` applies them
to the stored tables.  Nothing in the rest of the library imports this
package, so it can be left out of an installation.
"""
