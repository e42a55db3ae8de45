"""Scouting models: ratings, networks, player similarity, forecasts and transfer shortlists."""
