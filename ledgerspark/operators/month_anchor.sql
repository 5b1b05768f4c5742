-- uses: bridge
SELECT b AS anchor FROM bridge
