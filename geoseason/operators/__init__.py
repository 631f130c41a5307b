"""DataFrame operators for cleaning, scaling, assigning, clustering and summarising photos."""
