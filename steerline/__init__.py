"""Steerable SQL pipelines and fleet analytics for vehicle snapshot feeds, built on PySpark."""
