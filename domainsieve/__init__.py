"""Find, back-test and grade web domains for ad targeting with Apache Spark."""
