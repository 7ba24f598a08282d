"""Writers for the sales book, machine table, CSV copy, raw store and report snapshots."""
