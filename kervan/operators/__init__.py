"""DataFrame -> DataFrame operators: change folding and apply, nesting, windows, scans."""
