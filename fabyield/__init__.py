"""fabyield: semiconductor line-test yield analytics on Spark.

Landing text (a sensor matrix and a pass/fail log per export) is parsed into
bronze unit tables, cleaned and paired into silver rows, and published as
gold yield reports. Every step is a DataFrame function that runs on Spark.
"""
