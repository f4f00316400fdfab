"""Jobs for room availability, occupancy and housekeeping."""
