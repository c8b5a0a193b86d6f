{in_degrees}
