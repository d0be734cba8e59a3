"""Food-basket surveys: parsing of yearly sheets (one column per city), reporting and collection planning."""
