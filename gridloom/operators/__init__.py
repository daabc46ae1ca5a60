"""DataFrame-to-DataFrame transformations. None of them reads or writes the data or store directories."""
