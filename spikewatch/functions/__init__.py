"""Column-level building blocks: parsing, decoding and binning."""
