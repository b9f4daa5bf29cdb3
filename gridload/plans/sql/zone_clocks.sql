SELECT location, n_followed, n_ignored, clock FROM clocks
