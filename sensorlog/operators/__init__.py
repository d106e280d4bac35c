"""DataFrame-to-DataFrame operators over raw lines, parsed readings and the stored table."""
