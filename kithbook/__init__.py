"""CRM data processing with PySpark.

A person starts as a contact, becomes a lead, converts to a customer and places orders, and every
interaction is logged. The subpackages load, validate, report on and train models on those tables.
Every query and job is a function that takes a Spark session and a table source and returns a
DataFrame.
"""
