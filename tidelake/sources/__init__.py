"""Landing sources, lake layout and file inventories."""
