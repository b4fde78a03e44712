"""Named jobs over the landing-zone tables.  Each public function takes
(spark, base) where base is the folder holding the tables, and returns a
DataFrame; parameters beyond that are keyword arguments with defaults."""
