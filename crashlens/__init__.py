"""crashlens: road-crash record analytics on Spark DataFrames.

Every query is a lazy DataFrame transformation over the crash tables
(crashes, units, primary_person, charges, damages, endorse, restrictions).
Jobs that write results take their output folders as arguments.
"""

__version__ = "0.1.0"
