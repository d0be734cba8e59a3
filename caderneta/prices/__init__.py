"""Scraped cost-of-living prices: cleansing, validation, gap filling and the regional cost-of-living index."""
