"""Jobs for the database order table and its change feed of new and corrected orders."""
