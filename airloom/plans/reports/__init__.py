"""Reports built on the star schema. All of them treat invalid values as missing."""
