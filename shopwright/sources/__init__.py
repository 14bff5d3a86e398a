"""Reading the shop's feeds: feed tables, CSV and JSON files, file lineage."""
