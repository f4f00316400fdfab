"""Jobs for the guest register and the restaurant."""
