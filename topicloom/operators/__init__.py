"""Operations on DataFrames: scoring, fitting, tagging, neighbour search and reports."""
