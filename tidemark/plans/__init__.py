"""Jobs: compositions of operators over one folder of landed tables.

Every job takes ``(spark, root)``, where ``root`` holds the landed tables,
and returns a DataFrame.  Jobs never collect facts to the driver.
"""
