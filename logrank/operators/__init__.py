"""DataFrame-to-DataFrame operators: parsing jobs, windowed counts, ranking,
consumer offsets, late-data audit and heavy hitters."""
