"""Jobs for the movie catalog and its deliveries."""
