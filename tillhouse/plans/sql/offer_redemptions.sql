SELECT offer, count(offer) AS total_redemptions FROM sales GROUP BY offer
