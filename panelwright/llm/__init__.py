"""Operations on text corpora for model training: quality filters, web archives,
token counts, near-duplicate and repeated-passage removal, language-model
scores, sequence packing, source mixing and vector search.

Each operator module works on DataFrames with the column names its docstring
gives; ``jobs`` applies the operators to the tables of a folder.
"""
