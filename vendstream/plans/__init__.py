"""Jobs that read the fleet's tables from a folder and chain the operators."""
