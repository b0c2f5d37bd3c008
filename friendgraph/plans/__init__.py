"""Reports and jobs that read a data folder and return DataFrames."""
