"""Column expressions shared by the listing jobs: payload codecs, text
normalisation and time helpers. Everything here is a built-in Spark
expression except the Unicode key of `text.city_key`."""
