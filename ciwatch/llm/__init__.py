"""Operators for preparing text corpora: cleaning, duplicate removal, scoring, formatting and packing.

Every operator takes DataFrames and returns a DataFrame that holds only its own
columns next to the document id, so further columns of the input never clash.
"""
