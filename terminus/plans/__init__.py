"""Reports and jobs, as functions of DataFrames."""
