"""Rule-based fraud detection that supplements the fraud mart's two flags."""
