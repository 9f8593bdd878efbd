"""Jobs over the listing feed's tables. Each public job takes a Spark
session and the folder holding the tables and returns a DataFrame; the
DataFrame operators they compose live in `listingflow.operators`."""
