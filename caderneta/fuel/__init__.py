"""Weekly fuel price surveys: from listing pages and workbooks to monthly regional indices."""
