"""Retail food prices, from raw quotes to market series and national indices."""
