"""Build a consumer-lending relationship graph with Spark DataFrames.

Registrations, loan orders, uploaded address books and call logs become four
edge tables and three vertex tables, and from them a property graph of users,
orders and phone numbers.  Every step is a DataFrame function; the caller owns
the SparkSession.
"""

__version__ = "0.1.0"
