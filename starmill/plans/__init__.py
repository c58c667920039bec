"""Lazy query plans that clean the nine sources and build the star schema from them."""
