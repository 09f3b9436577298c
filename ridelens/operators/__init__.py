"""Filters, aggregates, series and rankings over trip DataFrames."""
