"""Reports, features and analyses of the catalog, traffic, network and placement history."""
