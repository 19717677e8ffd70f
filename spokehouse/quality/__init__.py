"""Reports on data quality issues in the source data and how the load handled them."""
