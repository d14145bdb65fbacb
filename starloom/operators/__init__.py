"""Domain-agnostic dimensional-modelling operators on DataFrames."""
