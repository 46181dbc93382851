-- uses: channel_figures
SELECT * FROM channel_figures
