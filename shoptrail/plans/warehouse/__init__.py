"""Loading, validation and cleaning of the shop tables."""
