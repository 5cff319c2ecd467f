"""Ingredient-based matching of recipes to products, and analysis of product ingredient lists."""
