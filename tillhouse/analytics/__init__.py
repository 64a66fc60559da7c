"""Analytics beyond the standard reporting views: logistics, buyers, merchandising and customer satisfaction."""
