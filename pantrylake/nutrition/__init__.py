"""Nutrient amounts: a flat fact table, and distribution statistics by product and food group."""
