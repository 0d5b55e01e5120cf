"""The company plan: bookings, recurring revenue, targets, and the scorecard that joins them."""
