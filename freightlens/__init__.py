"""Delivery-logistics analytics on Spark: cleansing, attribution, KPIs and reports."""
