"""DataFrame-to-DataFrame transformations that neither read nor publish tables."""
