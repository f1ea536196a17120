"""Reports and derived rates for feed operators and warehouse users."""
