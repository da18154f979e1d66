"""Master tables listing every game, player and team that data is collected for."""
