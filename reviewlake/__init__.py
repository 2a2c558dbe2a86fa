"""Product review analytics on PySpark.

Reviews and product metadata land in Bronze, are cleaned into Silver, are scored for sentiment
into Gold, and are served as marts and dashboard views.
"""
